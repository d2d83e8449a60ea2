"""Readers and per-feed adapters that turn raw tables into events."""
