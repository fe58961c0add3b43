"""Generic DataFrame operators, independent of the ERP schema. None of them sends a hot key to a single task."""
