"""DataFrame-to-DataFrame operators. Reading inputs and publishing outputs is handled by `jobs`."""
