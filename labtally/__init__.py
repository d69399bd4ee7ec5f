"""Per-user feature tables, data-quality reports and usage analytics for laboratory experiments."""

__version__ = "0.1.0"
