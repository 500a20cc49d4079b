"""The warehouse's business rules, implemented as DataFrame transformations shared by batch and streaming jobs."""
