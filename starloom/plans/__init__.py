"""Jobs and entry points: what a data team schedules and what a report reads."""
