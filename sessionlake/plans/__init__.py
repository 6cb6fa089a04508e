"""Runnable jobs: report queries over a folder of session tables and the bronze/silver/gold stages."""
