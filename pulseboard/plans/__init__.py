"""Runnable jobs over a folder of tables, each with defaults and, where exact, its reference SQL."""
