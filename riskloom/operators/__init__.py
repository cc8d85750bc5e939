"""Composable DataFrame -> DataFrame operators on claims tables."""
