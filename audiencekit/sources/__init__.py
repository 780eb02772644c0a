"""Reading and writing: input tables, stored tables, landing files, CSV exports."""
