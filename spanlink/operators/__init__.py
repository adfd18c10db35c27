"""DataFrame-to-DataFrame operators of detection, linking, export and reporting."""
