"""DataFrame transformations for impression and click logs."""
