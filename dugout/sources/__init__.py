"""Readers for raw tables, landed API documents and the player history."""
