"""Individual manifest pipeline steps, runnable as standalone jobs to inspect their output."""
