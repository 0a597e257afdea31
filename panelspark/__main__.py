from panelspark.cli import main

main()
