"""Ready-made reports over a folder of tables, and the batch and live refresh jobs."""
