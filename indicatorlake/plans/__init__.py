"""Source adapters, the full build, and analyses over the indicator table."""
