"""Transport domain logic, implemented as DataFrame transformations."""
