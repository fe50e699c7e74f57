"""Map layers on a hexagonal grid."""
