"""Reading stored files and catalogs, and writing versions and exports."""
