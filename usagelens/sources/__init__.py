"""Reading raw tenant tables and writing layered, versioned outputs."""
