"""Models fitted on bars with Spark ML, saved for later scoring."""
