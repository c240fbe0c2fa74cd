"""Models trained on the log, using Spark for feature aggregation and MLlib for fitting."""
