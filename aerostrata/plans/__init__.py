"""Lazy DataFrame and SQL plans that define the lake's tables and reports. This package performs no writes."""
