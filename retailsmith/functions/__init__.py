"""Column -> Column building blocks (cleansing, canonical codes, keys, durations)."""
