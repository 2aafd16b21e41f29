"""Tables that are updated incrementally by merging each batch instead of reprocessing the full history."""
