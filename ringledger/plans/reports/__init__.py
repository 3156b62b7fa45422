"""Operational reports on agents, campaigns, contacts and merchants."""
