"""Readers and writers for the shop tables and the payment-notification feed."""
