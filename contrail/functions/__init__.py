"""Column rules for weather text, clocks and zones, geography and aircraft registrations."""
