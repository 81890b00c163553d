"""Data quality: profiles of the layers, audits of the logged labels, and rejected lines."""
