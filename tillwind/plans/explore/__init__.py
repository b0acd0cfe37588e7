"""Ad hoc queries on the source tables, for analysts to run as is or adapt."""
