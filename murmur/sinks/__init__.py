"""Writers: index appends with counted, retried writes and bulk-format export."""
