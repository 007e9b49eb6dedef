"""Text corpus jobs, implemented as DataFrame transformations."""
