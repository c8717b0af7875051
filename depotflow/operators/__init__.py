"""Reusable relational operators, change windows and the versioned fact store."""
