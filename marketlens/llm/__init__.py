"""Preparing text for language-model training: filtering, de-duplication, masking, counting and packing."""
