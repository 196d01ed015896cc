"""Batch jobs that read and write folders: text reports, loads, audits and table maintenance."""
