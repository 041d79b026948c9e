"""Plug-ins that run inside tasks: page extractors, text encoders, pair scorers and answerers."""
