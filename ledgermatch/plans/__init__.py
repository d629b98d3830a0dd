"""End-to-end jobs built from the operators: load, reconcile and report."""
