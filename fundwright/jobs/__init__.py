"""Entry points that read sources, run operators and publish outputs."""
