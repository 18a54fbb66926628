"""Layer builds and refresh jobs that write, publish and read back stored tables."""
