"""End-to-end jobs built from the operators: slice loads, reports, alerts and experiments."""
