"""Writers: atomic catalog-table replacement, layer publishing and CSV export."""
