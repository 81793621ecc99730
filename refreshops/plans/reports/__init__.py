"""Reports and audits on past runs."""
