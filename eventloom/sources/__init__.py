"""Readers, validators and writers of the stored tables and the event topic."""
