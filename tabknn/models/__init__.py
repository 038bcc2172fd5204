"""Predictive models for any labeled table, with evaluation and tuning utilities."""
