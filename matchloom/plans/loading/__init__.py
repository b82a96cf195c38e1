"""Bulk loads from legacy collector databases, and related reports."""
