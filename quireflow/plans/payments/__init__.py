"""Jobs for payments and outstanding balances."""
