"""Regional indicator panels on Spark: reconcile names with boundaries, fill gaps, profile and tier regions, export dashboard data."""
