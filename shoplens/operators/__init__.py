"""E-commerce business logic, implemented as DataFrame transformations."""
