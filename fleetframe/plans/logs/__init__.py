"""Run logs, failures and changelogs."""
