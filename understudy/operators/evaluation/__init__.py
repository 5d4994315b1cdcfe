"""Fidelity and disclosure risk metrics for comparing synthetic tables with a real table."""
