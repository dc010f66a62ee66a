"""Operational reports on the data lake's runs, job attempts, uploads and stored files."""
