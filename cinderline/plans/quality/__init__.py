"""Data quality: raw input checks, rejected-row audits and anomaly detection."""
