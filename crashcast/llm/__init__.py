"""Text-corpus operators: filtering, deduplication, scanning, sharding and packing of documents."""
