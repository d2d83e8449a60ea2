"""Writers for landing objects, messages and partitioned tables."""
