"""Generic DataFrame operators for keyed daily logs. They take column names and have no repository-specific logic."""
