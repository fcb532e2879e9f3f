"""Readers and writers of the shop's feeds, reports and logs."""
