"""Each step of the main job as a standalone job, for inspecting or benchmarking it in isolation."""
