"""Time travel, change data capture and recovery for the raw tables."""
