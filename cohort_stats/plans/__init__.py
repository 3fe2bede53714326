"""The age-band report, the tables behind it, and its other output shapes."""
