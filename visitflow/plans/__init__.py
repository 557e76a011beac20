"""Jobs and reports built from the operators, each taking a data folder of raw tables."""
