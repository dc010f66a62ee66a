"""Data quality reports on ingested, rejected and stored records."""
