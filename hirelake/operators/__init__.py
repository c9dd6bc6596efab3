"""Skew-resistant DataFrame operators that keep work distributed when a hot key holds much of the data."""
