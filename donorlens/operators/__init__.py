"""DataFrame operators of the donor report and its companion analyses."""
