"""Readers of the stored tables and of the raw lab, archive and station-API inputs."""
