"""Data quality audits that profile the raw layer and reconcile it with the warehouse."""
