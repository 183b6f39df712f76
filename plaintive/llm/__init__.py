"""Training-data operators: cleaning, classifying, deduplicating, ordering and packing text documents."""
