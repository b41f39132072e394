"""DataFrame-to-DataFrame operators over catalogs, messages, frames and examples."""
