"""Runnable jobs over a raw export folder, and stored builds."""
