"""The service's business rules as DataFrame transformations, with no table writes or external calls."""
