"""Listening analyses kept up to date over a stream of plays, surviving stops and restarts."""
