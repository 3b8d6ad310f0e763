from ratewise.cli import main

main()
