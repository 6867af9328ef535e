"""Models fitted on Spark: instalment lapses, risk grades and peer groups."""
